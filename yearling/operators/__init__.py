"""DataFrame operators.

*Points* are observations: rows with `label double` and `features array<double>`, plus `song_id`
and `split` where required. *Models* are rows with a `model_id` and `MODEL_COLUMNS`.
Training operators return models, so their output can be scored like any stored model.
"""
