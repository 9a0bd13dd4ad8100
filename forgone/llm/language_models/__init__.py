"""Count-based language models trained on a full corpus, and text scoring with those models."""

from forgone.llm.language_models.ppm import PpmModel
from forgone.llm.language_models.scoring import score_texts
from forgone.llm.language_models.unigram import UnigramModel

__all__ = ["PpmModel", "UnigramModel", "score_texts"]
