"""Ridge, logistic, Poisson and gamma regression on sparse design matrices with any number of indicator columns.

``families`` defines the losses, ``solver`` minimises them without materialising the design or Gram matrix, and
``learner`` provides the DataFrame interface. ``private`` offloads from the solver the ridge effects that are local to a
single block of rows.
"""
