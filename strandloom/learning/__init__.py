"""Models that are trained on a study's own results and then applied to the rest of its data.

Rows whose size in bases is divisible by five are held out of training and used for evaluation.
"""
