"""Credit default model: dataset preparation, training and evaluation metrics."""
