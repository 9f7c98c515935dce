"""Links between two tokenizers' tokens, against their ends compared one by one."""

import numpy as np
import pytest

from terroir.llm import token_alignment
from terroir.llm.packing import tokenizer_file
from terroir.llm.token_alignment import common_ends

PATHS = tokenizer_file(token_alignment.TOKENIZER_A), tokenizer_file(token_alignment.TOKENIZER_B)


@pytest.fixture(scope="module")
def libraries():
    """Ids and token bytes of a text by the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()

    def piece(i):
        name = b.id_to_piece(i)
        return bytes.fromhex(name[3:5]) if b.is_byte(i) else name.replace("▁", " ").encode()

    def encode(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        return ids, ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]])

    return encode


def groups_of(text, encode):
    """``(A ids, B ids)`` of each group."""
    if not text:
        return []
    (a, b), pieces = encode(text)
    if any(b"".join(tokens) != b" " + text.encode() for tokens in pieces):
        return []
    ends_a, ends_b = ([int(end) for end in np.cumsum([*map(len, tokens)])] for tokens in pieces)
    groups, i, j = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        p, q = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[i:p], b[j:q]))
        i, j = p, q
    return groups


def test_long_texts_take_several_places():
    rng = np.random.default_rng(0)
    size = 40 * token_alignment.LANE_BYTES
    starts = np.array([0, 5, 5 + size // 2])
    edges = np.append(starts[1:], size)
    ends = [np.union1d(rng.integers(1, size, size // k), edges) for k in (3, 4)]
    a, b = common_ends(*ends, starts)
    assert (ends[0][a] == np.intersect1d(*ends)).all() and (ends[1][b] == np.intersect1d(*ends)).all()
