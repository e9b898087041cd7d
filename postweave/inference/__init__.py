"""Image models: scene classifier training and batch scoring, colour clustering, folder scoring."""
