"""Preparation of language-model training data: cleaning, duplicate search,
decontamination, tokenizing, filtering and search, each as a Spark job."""
