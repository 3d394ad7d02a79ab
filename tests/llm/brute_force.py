"""Brute-force reference implementations of the operators. Documents are passed as a dict mapping id to text."""

import itertools
import re
from collections import defaultdict


def removed_spans(docs, min_length=100):
    seen, spans = set(), {}
    for doc_id, text in sorted(docs.items()):
        data, doc_spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                span_start = (
                    doc_spans.pop()[0]
                    if doc_spans and doc_spans[-1][1] >= start
                    else start
                )
                doc_spans.append((span_start, start + min_length))
            seen.add(window)
        spans[doc_id] = doc_spans
    return spans


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def shingle_set(text, width=5, word=rb"[^\x20\x09-\x0D]+"):
    words = re.findall(word, (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similarity_components(docs, threshold_percent=75, width=5):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in docs.items()}
    components = {doc_id: {doc_id} for doc_id in docs}
    for left_id, right_id in itertools.combinations(docs, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in docs}


def remove_common_lines(docs, min_chars=20, min_docs=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in docs.items()}
    docs_by_line = defaultdict(set)
    for doc_id, lines in doc_lines.items():
        for line in lines:
            docs_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        return (
            len(normalize(line)) < min_chars
            or len(docs_by_line[normalize(line)]) < min_docs
            or doc_id == max(docs_by_line[normalize(line)])
        )

    retained = {
        doc_id: [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in doc_lines.items()
    }
    return {
        doc_id: (
            len(lines),
            len(lines) - len(retained[doc_id]),
            "\n".join(retained[doc_id]),
        )
        for doc_id, lines in doc_lines.items()
    }


def exact_duplicate_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return {
        doc_id: (min(members)[1], len(members))
        for members in groups.values()
        for _, doc_id in members
    }


def contained_items(docs, items, threshold=0.75):
    word_pattern = rb"[^\x20\x09-\x0D!-/:-@\[-`{-~]+"
    item_sets = {
        item_id: shingle_set(text, word=word_pattern) for item_id, text in items.items()
    }
    doc_sets = {
        doc_id: shingle_set(text, word=word_pattern) for doc_id, text in docs.items()
    }
    return {
        doc_id: sorted(
            item_id
            for item_id, item in item_sets.items()
            if item and len(item & doc) >= threshold * len(item)
        )
        for doc_id, doc in doc_sets.items()
    }
