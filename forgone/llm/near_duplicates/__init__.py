"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending frequency. Two similar sets must then share a shingle among their
first few, their *prefixes*, and extending the prefixes by one shingle raises the required overlap
by one (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", SIGMOD 2012).

``prefixes`` counts the shingles and selects each document's prefix. ``join`` generates and verifies
candidate pairs, and ``tiles`` does the same for large groups of documents that share hot shingles.
"""

from forgone.llm.near_duplicates.join import JaccardJoin, drop_near_duplicates
from forgone.llm.near_duplicates.prefixes import Similarity

__all__ = ["JaccardJoin", "Similarity", "drop_near_duplicates"]
