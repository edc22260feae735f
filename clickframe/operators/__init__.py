"""DataFrame transformations. Encoders are fitted once on the training data and then applied to any DataFrame."""
