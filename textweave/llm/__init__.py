"""Operators that prepare text for training language models: duplicate removal, benchmark
decontamination, quality and toxicity scores, licence scans, source mixing and token files."""
