"""Mine (anchor, positive, hard negative) training triplets for embedding models.

``threshold`` searches one block of candidates with Fagin's threshold algorithm. ``mining`` runs it
over all blocks, first for the positives and then for the negatives in each positive's score window.
"""

from forgone.llm.hard_negatives.mining import MiningRule, mine_hard_negatives

__all__ = ["MiningRule", "mine_hard_negatives"]
