"""The automaton's tokens against the tokenizers library, and its merges against
applying them one by one. All texts are made up for the tests."""

import itertools
import random
import sys
import unicodedata

import pytest
from tokenizers import Tokenizer

from tidemark.llm import token_automaton
from tidemark.llm.token_automaton import TokenAutomaton


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_automaton.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    with open(token_automaton.default_tokenizer(), encoding="utf-8") as f:
        return token_automaton.word_encoder(f.read())


def test_paths_are_what_merging_one_by_one_gives():
    r = random.Random(1)
    for _ in range(60):
        tokens, merges = ["a", "b"], []
        while len(merges) < 7:
            pair = r.choice(tokens), r.choice(tokens)
            if "".join(pair) not in tokens and produced("".join(pair), merges) == list(pair):
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = TokenAutomaton([0, 1])
        for left, right in merges:
            automaton.add_merge(*(tokens.index(t) for t in (left, right, left + right)))
        for word in map("".join, itertools.product("ab", repeat=7)):
            path = [tokens.index(t) for t in produced(word, merges)]
            assert all(automaton.has_arc(a, b) for a, b in zip(path, path[1:]))
            assert spellings(word, tokens, automaton) == [path]


def produced(word, merges):
    parts = list(word)
    for left, right in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (left, right):
                parts[i : i + 2] = [left + right]
            i += 1
    return parts


def spellings(word, tokens, automaton, state=None):
    """All paths of the automaton that spell ``word``."""
    if not word:
        return [[]]
    return [
        [i, *rest]
        for i, token in enumerate(tokens)
        if word.startswith(token) and (state is None or automaton.has_arc(state, i))
        for rest in spellings(word[len(token) :], tokens, automaton, i)
    ]


def test_ids_equal_the_library_for_every_character(library, encoder):
    # Those that this Python knows: the library's Unicode tables may be newer.
    characters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cs", "Cn")]
    for start in range(0, len(characters), 5000):
        text = "a" + "b, 1".join(characters[start : start + 5000])
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, hex(ord(characters[start]))


def test_ids_equal_the_library_on_odd_texts(library, encoder):
    r = random.Random(2)
    odd = [
        "", " \t\n", "It's we'll I'D 'S 's", "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext", "ΟΔΟΣ ΑΣ Σ", "İstanbul ẞ ǅ",
        "éȩ́ Å", "ab" * 30_000, "a" * 9999, "!?" * 5000, "12345 ½ ² ١٢", "​­\u0085x\x1cy", "日本語 text 🙂🙂",
    ]
    odd += ["".join(r.choices("aehilnorst 'S1.é", k=r.randint(1, 400))) for _ in range(300)]
    for text in odd:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_are_encoded_whole(spark, library):
    texts = [None, "", "Some text, twice.", "Some text, twice.", "word " * 50_000]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = token_automaton.encode_texts(docs, token_automaton.default_tokenizer()).collect()
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [(r.doc_id, r.ids) for r in got] == [(i if i else None, ids) for i, ids in enumerate(expected)]
    assert [r.decoded for r in got] == [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert token_automaton.encode_texts(docs.where("false"), token_automaton.default_tokenizer()).count() == 0
