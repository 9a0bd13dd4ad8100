"""Select documents that resemble a target corpus using importance resampling.

``ranges`` hashes and compares n-grams in place, ``table`` interns the n-grams of a batch, and
``resampling`` counts them in both corpora, weights each document and draws the sample. See Xie et
al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023).
"""

from forgone.llm.importance.resampling import ImportanceModel, draw_by_weight, resample

__all__ = ["ImportanceModel", "draw_by_weight", "resample"]
