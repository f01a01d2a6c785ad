"""The churn model: boosted trees on static features and a recurrent network on a daily sequence.

Models read the columns ``x_static`` (``array<double>``, null or NaN meaning missing), ``x_seq``
(``array<array<double>>``, oldest step first) and, for training, ``label`` (1, 0 or null for unknown).
"""
