"""Feature vectors, MLlib models, model selection and evaluation."""
