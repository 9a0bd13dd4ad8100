"""Fixtures for data directories with edge-case and empty corpus tables."""

import math

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(1, 78),
        generate_text(2, 90),
    ]
    languages = ["en", None, "de", "xx"]
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2],
        [1, 2],
        [-3, 1],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (n, text, languages[n % 4], None, None) for n, text in enumerate(texts)
        ],
        labels=[(n, [1, 1, None][n % 3], [0, 1, None, 0][n % 4]) for n in range(40)],
        embeddings=[
            *(
                (10 * n, vectors[n % len(vectors)], [0, 1, 0, None][n % 4])
                for n in range(-4, 30)
            ),
            *((1000 + n, [1, n / 5], n % 2) for n in range(10)),
        ],
        benchmark=list(enumerate([*EDGE_CASE_TEXTS, generate_text(2, 30)])),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
