"""The core of three corpus operators against plain Python, on rows made up here."""

import random
from collections import Counter

import numpy as np
import pytest

from fareflow.llm.components import connected_components
from fareflow.llm.fingerprints import _STEP, likeness, order_minhash
from fareflow.llm.secrets import NEEDS, PARTS, STRONG, find_secrets
from fareflow.llm.simhash import near_links
from fareflow.llm.text import mix

WORD = (1 << 64) - 1
STEP = int(_STEP)


def mixed(value):
    return int(mix(np.array([value & WORD], np.uint64))[0])


def plain_signature(text, size, sketches, selected):
    """Order MinHash by its definition: number the k-mers, take the smallest, hash them in text order."""
    seen, kmers = Counter(), []
    for i in range(len(text) - size + 1):
        value = 0
        for char in text[i:i + size]:
            value = (value * STEP + ord(char) + 1) & WORD
        kmers.append(mixed(mixed(value) + seen[value] * STEP))
        seen[value] += 1
    signature = []
    for sketch in range(1, sketches + 1):
        factor = mixed(sketch * STEP) | 1
        smallest = sorted(range(len(kmers)), key=lambda i: kmers[i] * factor & WORD)[:selected]
        value = 0
        for i in sorted(smallest):
            value = mixed(value * STEP + kmers[i])
        signature.append(value >> 32)
    return signature


@pytest.mark.parametrize("text", ["abcabcabcabd", "aaaaaaaaaa", "é😀 mixed widths é😀 mixed", "abcd"])
def test_signature_follows_its_definition(text):
    assert order_minhash(text, 4, 16, 3).tolist() == plain_signature(text, 4, 16, 3)


def test_signature_of_a_text_longer_than_a_block():
    draw = random.Random(3)
    text = "".join(draw.choices("abcdefgh ", k=9000))
    assert order_minhash(text, 6, 4, 2).tolist() == plain_signature(text, 6, 4, 2)


def test_likeness_falls_when_parts_swap_places():
    draw = random.Random(4)
    one, other = ("".join(draw.choices("abcdefghijklmnop ", k=1500)) for _ in range(2))
    whole = order_minhash(one + other)
    edited = order_minhash(one + "x" + other)
    assert likeness(whole, whole) == 1
    assert likeness(whole, edited) > 0.85 > likeness(whole, order_minhash(other + one)) > 0.2


# Made-up credentials, one for each kind of part.
PIECES = {"assign": "password=notarealvalue1", "access": "AKIA" + "NOTAREALKEYATALL", "hex": "0123456789abcdef" * 2,
          "key": "Not/A+Real/Key" + "xYz" * 8 + "Qq", "account": "login=somebody.made.up",
          "endpoint": "https://example.org/made/up"}


def test_weak_parts_count_only_beside_their_complements(spark):
    draw = random.Random(7)
    texts, want = [], []
    for _ in range(150):
        text, spans = "", []
        for kind in draw.choices(list(PIECES), k=draw.randint(1, 5)):
            text += draw.choice("-.") + " " * draw.choice([1, 20, 38, 39, 40, 41, 90])
            spans.append((len(text), len(text) + len(PIECES[kind]), kind))
            text += PIECES[kind] + " "
        texts.append(text)
        # Every pair of parts is compared here.
        want.append([s for s in spans if s[2] in STRONG or all(
            any(PARTS[o[2]] == part and o != s and max(o[0] - s[1], s[0] - o[1]) <= 40 for o in spans)
            for part in NEEDS[s[2]])])
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), scope_chars=40)
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in found.collect()}
    assert got == dict(enumerate(want))
    assert 0 < sum(map(len, want)) < sum(sum(t.count(p) for p in PIECES.values()) for t in texts)


@pytest.mark.parametrize("max_bits", [2, 3])
def test_crowded_segments_lose_no_link(spark, max_bits):
    draw = random.Random(max_bits)
    prints = {0, 1 << 63}
    while len(prints) < 160:  # nearly all share their upper half
        near = draw.choice(sorted(prints)) if draw.random() < 0.6 else draw.getrandbits(32)
        for bit in draw.sample(range(64 if draw.random() < 0.2 else 32), draw.randint(1, 4)):
            near ^= 1 << bit
        prints.add(near)
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = near_links(spark.createDataFrame([(s,) for s in signed.values()], "print long"), max_bits, bucket_rows=8)
    assert all(((r.a ^ r.b) & WORD).bit_count() <= max_bits for r in links.collect())
    root = {r.node: r.root for r in connected_components(links).collect()}
    found = {p: root.get(s, s) for p, s in signed.items()}
    assert 1 < len(set(group.values())) < len(prints)
    assert len(set(zip(group.values(), found.values()))) == len(set(group.values())) == len(set(found.values()))
