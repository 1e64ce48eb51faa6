"""Preparation of text corpora for language-model training: filters, near-duplicate removal, token files, sequence
packing, chat formatting and web archives, each as a Spark job over whole tables."""
