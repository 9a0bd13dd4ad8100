"""Operators that turn a text corpus into training data for language models.

| Step | Module |
|---|---|
| Clean lines and filter out low-quality text | ``quality`` |
| Find near duplicates, remove repeated spans | ``near_duplicates``, ``repeated_spans`` |
| Redact PII, detect toxic passages | ``pii``, ``toxicity`` |
| Score texts with language models | ``language_models`` |
| Select documents that resemble a target corpus | ``importance`` |
| Search embeddings, mine training triplets | ``neighbours``, ``hard_negatives`` |
| Count tokens, mix domains, pack sequences | ``token_counts``, ``mixing``, ``packing`` |
| Write token ids to binary files | ``token_files`` |

Each operator takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it works
across documents. Null text is treated as an empty string. Output columns overwrite input columns of
the same name, and other input columns don't affect the result. ``queries`` applies the operators to
the tables in a data directory. Nothing else in the library depends on this package.
"""
