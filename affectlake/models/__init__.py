"""Classifiers fitted with MLlib: one-vs-rest boosting, forests, kernel SVM, perceptron, soft vote."""
