"""Model-agnostic evaluation, tuning and ensembling of class probabilities."""
