"""Encoding, feature selection, classifiers, model selection and explanation, as `pyspark.ml` stages."""
