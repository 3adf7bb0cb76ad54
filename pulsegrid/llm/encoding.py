"""Byte-level BPE encoding of whole texts through their distinct words.

The split pattern never matches across a space that stands before a visible
character: such a space always opens the next match.  A text can therefore be
cut there, each distinct piece ("word", with its leading space) encoded once,
and the ids joined in order: they are exactly the ids of the whole text.
"""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsegrid.llm.blocks import buffer_of

#: The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: A space before white space (of any standard) or at the end: no place to cut.
_NO_CUT = r" (?:[\s\x1c-\x1f\x{85}\p{Z}]|$)"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a rank file or a tokenizer's JSON file.

    In the JSON file the ids must follow the order of the merges, as they do in
    published byte-level vocabularies; special tokens are left out.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        parsed = json.load(file)
    letters = _byte_letters()
    special = {token["content"] for token in parsed.get("added_tokens", ())}
    model = parsed["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the order of the merges")
    return {bytes(letters[c] for c in token): i
            for token, i in model["vocab"].items() if token not in special}


@functools.cache
def encoding_of(path: str):
    """The encoding of a vocabulary file; one per worker process."""
    import tiktoken

    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path),
                             special_tokens={})


def cut_words(text: str) -> list[str]:
    """Cut ``text`` at every space before a visible character; the spaces are dropped.

    ``" ".join(cut_words(t)) == t``, whatever other white space ``t`` holds.
    """
    first, *rest = text.split(" ")
    words = [first]
    for piece in rest:
        if piece and not piece[0].isspace():
            words.append(piece)
        else:
            words[-1] += " " + piece
    return words


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a block of texts, each text as word numbers, words per text.

    Words carry their leading space; the first word of a text has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.split_pattern(texts, " ")
    odd = np.flatnonzero(pc.match_substring_regex(texts, _NO_CUT).to_numpy(zero_copy_only=False))
    if len(odd):
        parts, done = [], 0
        for i in odd.tolist():
            parts += [lists.slice(done, i - done), pa.array([cut_words(texts[i].as_py())], lists.type)]
            done = i + 1
        lists = pa.concat_arrays([*parts, lists.slice(done)])
    words = lists.flatten()
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    inner, first = words.dictionary_encode(), words.take(pa.array(starts)).dictionary_encode()
    codes = inner.indices.to_numpy().astype(np.uint32)
    codes[starts] = first.indices.to_numpy() + len(inner.dictionary)
    spaced = pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x
                                           for x in (" ", inner.dictionary, "")))
    return pa.concat_arrays([spaced, first.dictionary]), codes, sizes


@functools.cache
def _opens_with_space(path: str) -> np.ndarray:
    ranks = read_ranks(path)
    opens = np.zeros(max(ranks.values()) + 1, bool)
    opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True
    return opens


def encode_words(words: pa.Array, path: str) -> pa.Array:
    """The ids of each word as little-endian unsigned 32-bit integers.

    Words whose only space is the leading one are encoded together: an id whose
    token opens with a space then marks where each word begins.
    """
    encoding = encoding_of(path)
    simple = pc.match_substring_regex(words, "^ [^ ]+$").to_numpy(zero_copy_only=False)
    offsets, text = buffer_of(words.filter(pa.array(simple)))
    ids = encoding.encode_to_numpy(text[offsets[0]:offsets[-1]].tobytes().decode()).astype("<u4")
    ends = np.r_[np.flatnonzero(_opens_with_space(path)[ids]), len(ids)].astype(np.int64) * 4
    together = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1,
                                     [None, pa.py_buffer(ends), pa.py_buffer(ids)])
    single = pa.array([np.asarray(encoding.encode_ordinary(word), "<u4").tobytes()
                       for word in words.filter(pa.array(~simple)).to_pylist()], pa.large_binary())
    place = np.empty(len(words), np.int64)
    place[np.r_[np.flatnonzero(simple), np.flatnonzero(~simple)]] = np.arange(len(words))
    return pa.concat_arrays([together, single]).take(pa.array(place))


def join_words(ids: pa.Array, codes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The ids of each text, from the ids of the words and the text's word numbers."""
    flat = ids.take(pa.array(codes))
    offsets, data = buffer_of(flat)
    ends = np.asarray(offsets)[np.r_[0, np.cumsum(sizes)]].astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                 [None, pa.py_buffer(ends), pa.py_buffer(data)])
