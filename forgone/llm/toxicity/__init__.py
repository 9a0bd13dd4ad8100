"""Detect toxic passages as maximum-scoring segments of per-word scores.

``lexicon`` learns word log-odds, ``segments`` finds the segments and tests their statistical
significance, and ``model`` trains both on labelled documents and applies them.
"""

from forgone.llm.toxicity.model import ToxicityModel

__all__ = ["ToxicityModel"]
