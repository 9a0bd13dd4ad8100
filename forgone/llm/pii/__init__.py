"""Detect and redact personally identifiable information (PII).

``candidates`` generates overlapping spans with permissive patterns, ``features`` extracts format
and context features, ``boosting`` trains a classifier to reject false positives, and ``detector``
selects the final spans. ``examples`` generates synthetic training data when no manual labels exist.
"""

from forgone.llm.pii.detector import PiiDetector
from forgone.llm.pii.examples import planted_examples

__all__ = ["PiiDetector", "planted_examples"]
