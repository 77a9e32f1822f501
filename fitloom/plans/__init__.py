"""End-to-end jobs built from the readers, operators and trainers."""
