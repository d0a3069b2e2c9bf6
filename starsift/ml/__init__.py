"""TF-IDF features, sentiment classifiers and their evaluation."""
