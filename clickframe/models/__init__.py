"""Click prediction models built on Spark ML.

A learner takes examples with a `label`, a float array `features` and an `is_held_out` flag. It
trains on the rows that aren't held out, and uses the holdout rows only for early stopping.
"""
