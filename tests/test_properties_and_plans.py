import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.functions.numeric import NUMBER_PATTERN, parse_finite
from fitloom.operators.stats import column_stats
from fitloom.plans import inbox_jobs, mail_jobs

_NUMBER = re.compile(NUMBER_PATTERN)


def reference_parse(text):
    """Plain Python statement of the cell rule: trimmed, pattern match, finite."""
    if text is None:
        return None
    t = text.strip(" ")
    if not _NUMBER.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


cells = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789+-.eE dDfFxXpnaNIiy,", max_size=8),
        st.from_regex(r"[+-]?[0-9]{0,3}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?", fullmatch=True),
        st.sampled_from(["NaN", "Infinity", "-inf", "1e999", "0x1p3", "1d", "2f", " 7 ", ".5", "5.", "1e-400"]),
    ),
    min_size=50,
    max_size=200,
)


@settings(max_examples=6, deadline=None)
@given(cells)
def test_cell_rule_matches_pattern(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(parse_finite("c")).collect()]
    want = [reference_parse(v) for v in values]
    assert got == want


def test_stats_do_not_depend_on_partitioning(spark, sf001):
    lab = mail_jobs.mail_src.labeled_rows(mail_jobs.read_table(spark, sf001, "mail_rows"))
    a = {r.position: r for r in column_stats(lab).collect()}
    b = {r.position: r for r in column_stats(lab.repartition(13)).collect()}
    for p in a:
        assert a[p].n_rows == b[p].n_rows
        assert math.isclose(a[p].mean, b[p].mean, rel_tol=1e-12)
        assert math.isclose(a[p].variance, b[p].variance, rel_tol=1e-9)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_and_metric_plans_stay_in_the_jvm(spark, sf001):
    for job in (inbox_jobs.predict_probability, inbox_jobs.evaluate_binary, inbox_jobs.score_all_weight_sets,
                mail_jobs.column_stats, mail_jobs.logistic_gradient):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_auc_running_sums_are_partitioned(spark, sf001):
    plan = _plan(inbox_jobs.roc_auc(spark, sf001))
    windows = [line for line in plan.split("\n") if "Window [" in line and "sum(neg" in line]
    per_score = [w for w in windows if "_s#" in w]
    # The running sum over distinct scores is partitioned by score bucket, never global.
    assert per_score and all("windowspecdefinition(_b#" in w for w in per_score)


def test_repeated_rows_are_grouped_without_their_cells(spark, sf0001):
    """Grouping sorts its input, so whole rows would take many times the memory."""
    report = mail_jobs.duplicate_rows_report(spark, sf0001)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    (grouping,) = [line for line in plan.split("\n") if "Aggregate [" in line]
    assert "fingerprint#" in grouping and "xxhash64" not in grouping and "w00#" not in grouping
