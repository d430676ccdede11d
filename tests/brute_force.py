"""Single-machine reference implementations of the Spark jobs, for small inputs."""

import itertools
import json
import math
import string
import unicodedata
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow.parquet as pq

LABELS = ["Negative", "Neutral", "Positive"]
INVALID_JSON = object()


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def stop_words(data_dir: str) -> set[str]:
    return {row["word"] for row in read_table(data_dir, "stop_words")}


def label(rating: float | None) -> str:
    return "Positive" if rating is None else LABELS[2 - (rating <= 3) - (rating < 3)]


def cleaned(text: str | None) -> str:
    chars = (
        char
        for char in (text or "").lower()
        if char not in string.punctuation and not char.isdecimal()
    )
    return " ".join("".join(chars).split())


def terms(text: str | None, excluded_words=()) -> list[str]:
    runs = itertools.groupby(
        cleaned(text), lambda char: unicodedata.category(char)[0] in "LN"
    )
    words = ("".join(run) for is_word, run in runs if is_word)
    return [word for word in words if len(word) > 1 and word not in excluded_words]


def tfidf(texts: list[str | None], excluded_words=()) -> tuple[list[str], np.ndarray]:
    """Return the sorted vocabulary and a dense matrix of L2-normalized TF-IDF vectors."""
    term_counts = [Counter(terms(text, excluded_words)) for text in texts]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    term_index = {term: index for index, term in enumerate(sorted(doc_freqs))}
    matrix = np.zeros((len(texts), len(term_index)))
    for row, counts in zip(matrix, term_counts):
        for term, term_freq in counts.items():
            row[term_index[term]] = term_freq * (
                math.log((1 + len(texts)) / (1 + doc_freqs[term])) + 1
            )
        row /= np.linalg.norm(row) or 1
    return list(term_index), matrix


class Corpus:
    """Reviews with their sentiment labels and TF-IDF vectors."""

    def __init__(self, reviews: list[dict], excluded_words=()):
        self.ids = np.array([review["review_id"] for review in reviews])
        self.labels = np.array([label(review["overall"]) for review in reviews])
        self.terms, self.matrix = tfidf(
            [review["review_text"] for review in reviews], excluded_words
        )
        self.vectors = dict(zip(self.ids.tolist(), self.matrix))
        self.label_of = dict(zip(self.ids.tolist(), self.labels.tolist()))

    @staticmethod
    def of(data_dir: str) -> "Corpus":
        return Corpus(read_table(data_dir, "reviews"), stop_words(data_dir))

    def squared_distance(self, left_id: int, right_id: int) -> float:
        return float(((self.vectors[left_id] - self.vectors[right_id]) ** 2).sum())

    def neighbors(
        self, labels: list[str], k: int = 5
    ) -> dict[int, list[tuple[float, int]]]:
        nearest = {}
        for name in labels:
            ids, vectors = (
                self.ids[self.labels == name].tolist(),
                self.matrix[self.labels == name],
            )
            squared_norms = (vectors**2).sum(axis=1)
            distances = np.abs(
                squared_norms[:, None] + squared_norms - 2 * vectors @ vectors.T
            ).round(9)
            for review_id, row in zip(ids, distances.tolist()):
                nearest[review_id] = sorted(
                    pair for pair in zip(row, ids) if pair[1] != review_id
                )[:k]
        return nearest


def logistic_objective(features, targets, weights, intercepts, c=1.0) -> float:
    logits = features @ weights + intercepts
    return (
        c * (np.log(np.exp(logits).sum(axis=1)).sum() - (logits * targets).sum())
        + (weights**2).sum() / 2
    )


def logistic_minimum(features, targets, c=1.0) -> float:
    """Return the minimum logistic objective, running accelerated gradient descent until the gradient is near zero."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    learning_rate = 1 / (1 + c * np.linalg.norm(design_matrix, 2) ** 2 / 2)
    params = lookahead = np.zeros((design_matrix.shape[1], targets.shape[1]))
    while True:
        exp_logits = np.exp(design_matrix @ lookahead)
        gradient = (
            c
            * design_matrix.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
        )
        gradient[:-1] += lookahead[:-1]
        if np.abs(gradient).max() < 1e-5:
            return logistic_objective(
                features, targets, lookahead[:-1], lookahead[-1], c
            )
        next_params = lookahead - learning_rate * gradient
        params, lookahead = next_params, next_params + 0.9 * (next_params - params)


def hinge_objective(features, targets, weights, intercept) -> float:
    return (
        np.maximum(0, 1 - targets * (features @ weights + intercept)).sum()
        + weights @ weights / 2
    )


def hinge_lower_bound(features, targets) -> float:
    """Return the dual objective after sequential minimal optimization (SMO), a lower bound on the primal objective."""
    kernel = features @ features.T
    lower = np.minimum(targets, 0)
    upper = np.maximum(targets, 0)
    duals = np.zeros(len(targets))
    gradient = targets.astype(float)
    while True:
        i = np.argmax(np.where(duals < upper - 1e-12, gradient, -np.inf))
        j = np.argmin(np.where(duals > lower + 1e-12, gradient, np.inf))
        if gradient[i] - gradient[j] < 1e-5:
            return duals @ targets - duals @ kernel @ duals / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - duals[i],
            duals[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        duals[i] += step
        duals[j] -= step
        gradient -= step * (kernel[i] - kernel[j])


def macro_f1(pairs) -> float:
    """Compute the macro-averaged F1 score from (true label, predicted label) pairs."""
    pairs = list(pairs)
    label_counts = Counter(name for pair in pairs for name in pair)
    return np.mean(
        [2 * pairs.count((name, name)) / count for name, count in label_counts.items()]
    )


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def get_json_type(value) -> str:
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "number")


def read_valid_messages(data_dir: str) -> dict[tuple[int, int], dict]:
    """Return the payloads of valid messages, keyed by (partition, offset)."""
    payloads = {}
    for row in read_table(data_dir, "review_messages"):
        body = parse_strict_json((row["msg_value"] or b"").decode(errors="replace"))
        if isinstance(body, dict) and all(
            body.get(name) not in (None, "") for name in ("asin", "reviewText")
        ):
            text = body["reviewText"]
            text = (
                text
                if isinstance(text, str)
                else json.dumps(text, separators=(",", ":"), ensure_ascii=False)
            )
            payloads[row["partition_no"], row["msg_offset"]] = body | {
                "reviewText": text
            }
    return payloads


class _Node:
    def __init__(self, tag: str, attributes):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []
        self.classes = (self.attributes.get("class") or "").split()

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, _Node) and child.tag not in ("script", "style"):
                yield from child.walk()

    def all(self, tag: str) -> list["_Node"]:
        return [
            node for node in self.walk() if isinstance(node, _Node) and node.tag == tag
        ]

    def texts(self) -> list[str]:
        return [node for node in self.walk() if isinstance(node, str)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [_Node("", [])]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs)
        self.path[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        if depths := [depth for depth, node in enumerate(self.path) if node.tag == tag]:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_page(html: str | None) -> tuple[str, int, list[tuple]]:
    """Parse the full DOM and return the product ID, review block count and ``(name, date, title, text)`` per review."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    root = builder.path[0]
    inputs = [node.attributes for node in root.all("input")]
    asins = [
        attrs.get("value")
        for attrs in inputs
        if (attrs.get("id"), attrs.get("name")) == ("ASIN", "ASIN")
    ]
    blocks = [
        node for node in root.all("li") if node.classes == ["review", "aok-relative"]
    ]
    body_classes = [
        "a-expander-content",
        "reviewText",
        "review-text-content",
        "a-expander-partial-collapse-content",
    ]

    def find_title_and_body_spans(block: _Node) -> list[list[_Node]]:
        bodies = [node for node in block.all("div") if node.classes == body_classes]
        titles = [
            node
            for node in block.all("a")
            if node.attributes.get("data-hook") == "review-title"
        ]
        return [
            matches[0].all("span") if matches else [None]
            for matches in (titles, bodies)
        ]

    def extract_fields(block: _Node) -> tuple:
        titles, bodies = find_title_and_body_spans(block)
        spans = block.all("span")
        metadata = [
            [node for node in spans if cls in node.classes]
            for cls in ("a-profile-name", "review-date")
        ]
        name, date, text = (
            "".join(part.strip() for part in nodes[0].texts()) if any(nodes) else None
            for nodes in (*metadata, bodies)
        )
        return name, date, titles[-1] and "".join(titles[-1].texts()).strip(), text

    valid_blocks = itertools.takewhile(
        lambda block: all(find_title_and_body_spans(block)), blocks
    )
    return (
        (asins[0] if asins else None) or "",
        len(blocks),
        [extract_fields(block) for block in valid_blocks],
    )
