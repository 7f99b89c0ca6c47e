"""Models trained on the delivered data to improve on constant defaults.

Each model holds out part of its labelled data and also returns predictions for that holdout set,
so every run can be evaluated. None of the models use randomness.
"""
