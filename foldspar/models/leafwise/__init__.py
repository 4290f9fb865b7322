"""Gradient-boosted trees with leaf-wise growth and native categorical splits (Ke et al., 2017).

``bins`` discretises the features, ``histograms`` aggregates gradients on the executors, ``growth`` builds a tree from
those histograms, and ``learner`` runs boosting for all folds at once.
"""
