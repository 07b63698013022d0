"""Brute-force reference implementations of the operators over lists of (id, text) tuples."""

import base64
import math
import re
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import tiktoken

from recallyard.llm.bpe import SPLIT_PATTERN
from tests.llm.corpora import lower_ascii, sort_rows


def _rank(doc_id):
    return math.inf if doc_id is None else doc_id


def find_benchmark_hits(docs, benchmark_items, min_words=10, min_coverage=1.0):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        item_words = tokenize(text)
        width = min(min_words, math.ceil(min_coverage * len(item_words)))
        for start in range(len(item_words) - width + 1 if item_words else 0):
            ngram_index[item_words[start : start + width]].add(item_id)
    widths = {len(ngram) for ngram in ngram_index}
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    hit_positions.update(range(start, start + width))
                    item_ids |= ngram_index[words[start : start + width]]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return sort_rows(rows)


def group_near_duplicates(docs, shingle_words, min_jaccard_percent):
    def get_shingles(text):
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)))
        starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
        return {words[start : start + shingle_words] for start in starts}

    shingle_sets = [get_shingles(text) for _, text in docs]
    groups = list(range(len(docs)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and groups[i] != groups[j]:
            overlap = len(left & right)
            if 100 * overlap >= min_jaccard_percent * (
                len(left) + len(right) - overlap
            ):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    members = defaultdict(list)
    for (doc_id, _), group in zip(docs, groups):
        members[group].append(doc_id)
    return sort_rows(
        (doc_id, len(shingles), min(members[group], key=_rank))
        for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups)
    )


def deduplicate_substrings(docs, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, content in sorted(encoded_docs, key=lambda doc: _rank(doc[0])):
        for start in range(len(content) - width + 1):
            first_doc_ids.setdefault(content[start : start + width], _rank(doc_id))
    rows = []
    for doc_id, content in encoded_docs:
        mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if first_doc_ids[content[start : start + width]] < _rank(doc_id):
                mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(content, mask) if not is_duplicate
        )
        rows.append((doc_id, len(content), spans, deduplicated))
    return sort_rows(rows)


def deduplicate_lines(docs, min_documents, keep_first, min_length=1):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    docs = sorted(docs, key=lambda doc: (_rank(doc[0]), doc[1] or ""))
    docs_by_line = defaultdict(set)
    for row_index, (doc_id, text) in enumerate(docs):
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(
                ("row", row_index) if doc_id is None else doc_id
            )
    rows, seen = [], set()
    for doc_id, text in docs:
        lines, output_lines = (text or "").split("\n"), []
        for line in lines:
            is_duplicate = (
                len(normalize(line)) >= min_length
                and len(docs_by_line[normalize(line)]) >= min_documents
            )
            if not is_duplicate or (keep_first and normalize(line) not in seen):
                output_lines.append(line)
            seen.add(normalize(line))
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(output_lines),
                "\n".join(output_lines),
            )
        )
    return sort_rows(rows)


def find_high_confidence_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(get_digits(value)[::-1])
        )
        return 12 <= len(get_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def build_reference_tokenizer(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
