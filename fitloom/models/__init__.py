"""Model trainers: gradient descent, AdaGrad, L-BFGS and ridge regression."""
