"""The departure-delay model: features, training, evaluation, storage and scoring."""
