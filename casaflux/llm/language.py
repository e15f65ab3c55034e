"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, functions as F

from casaflux.llm.common import map_batches, sample_of_each

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


class ByteNetwork:
    """Byte vectors, filters of several widths, the largest response of each, and a softmax layer."""

    def __init__(self, languages: list[str], size: int = 6, filters: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.languages = languages
        self.layers = {"bytes": rng.normal(0, 1, (256, size)).astype(np.float32)}
        for width in WIDTHS:
            self.layers[f"filter{width}"] = draw(width * size, filters)
            self.layers[f"bias{width}"] = np.zeros(filters, np.float32)
        self.layers["out"] = draw(len(WIDTHS) * filters, len(languages))
        self.layers["out_bias"] = np.zeros(len(languages), np.float32)

    def _spread(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Each place's vector with the ones after it."""
        places = vectors.shape[1] - width + 1
        return np.concatenate([vectors[:, k: k + places] for k in range(width)], axis=2)

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's largest response in each window, not below zero."""
        vectors = self.layers["bytes"][windows]
        pooled = [(self._spread(vectors, width) @ self.layers[f"filter{width}"]).max(axis=1) + self.layers[f"bias{width}"]
                  for width in WIDTHS]
        return np.maximum(np.concatenate(pooled, axis=1), 0)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Each language's chance for each window of bytes."""
        return softmax(self.features(windows) @ self.layers["out"] + self.layers["out_bias"])

    def train(self, windows: np.ndarray, answers: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise cross-entropy with adaptive steps."""
        rng, step = np.random.default_rng(1), 0
        moments = {name: [np.zeros_like(layer), np.zeros_like(layer)] for name, layer in self.layers.items()}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for rows in np.split(order, range(batch, len(order), batch)):
                step += 1
                for name, slope in self._slopes(windows[rows], answers[rows]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    self.layers[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)

    def _slopes(self, windows: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        layers, n = self.layers, np.arange(len(windows))
        vectors, pooled, spreads, peaks = layers["bytes"][windows], [], [], []
        for width in WIDTHS:
            spreads.append(self._spread(vectors, width))
            response = spreads[-1] @ layers[f"filter{width}"]
            peaks.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, peaks[-1][:, None], 1)[:, 0] + layers[f"bias{width}"])
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = softmax(features @ layers["out"] + layers["out_bias"])
        error[n, answers] -= 1
        error /= len(windows)
        slopes = {"out": features.T @ error, "out_bias": error.sum(axis=0), "bytes": np.zeros_like(layers["bytes"])}
        back = np.split((error @ layers["out"].T) * (features > 0), len(WIDTHS), axis=1)
        size = vectors.shape[2]
        for width, spread, peak, own in zip(WIDTHS, spreads, peaks, back):
            at_peak = spread[n[:, None], peak]
            slopes[f"filter{width}"] = np.einsum("nfd,nf->df", at_peak, own)
            slopes[f"bias{width}"] = own.sum(axis=0)
            to_vectors = own[:, :, None] * layers[f"filter{width}"].T
            for k in range(width):
                np.add.at(slopes["bytes"], windows[n[:, None], peak + k], to_vectors[:, :, k * size: (k + 1) * size])
        return slopes


def softmax(z: np.ndarray) -> np.ndarray:
    """Chances from scores, row by row."""
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def windows_of(text: str) -> np.ndarray:
    """The whole text's bytes in windows of fixed length; spaces fill the last one."""
    data = text.encode("utf-8", "replace")
    data += b" " * (-len(data) % WINDOW)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


def fit(docs: DataFrame, per_language: int = 600) -> ByteNetwork | None:
    """Train on one window of text from at most `per_language` documents of each language.

    Documents with a null language or id or without a letter are left out. The sample, the
    window's place in its text and so the network are the same on every run. None if there is
    nothing to learn from.
    """
    named = sample_of_each(docs.where("lang IS NOT NULL AND doc_id IS NOT NULL"), "lang", per_language)
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW + 1, F.lit(1)).cast("long"))
    excerpt = F.substring("text", place.cast("int") + 1, F.lit(WINDOW))
    rows = named.where(F.col("text").rlike(r"\p{L}")).select("lang", "doc_id", excerpt.alias("excerpt")).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: (row.lang, row.doc_id))
    languages = sorted({row.lang for row in rows})
    network = ByteNetwork(languages)
    network.train(np.concatenate([windows_of(row.excerpt)[:1] for row in rows]),
                  np.array([languages.index(row.lang) for row in rows]))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, batch: int = 512) -> DataFrame:
    """Name every whole text's language: doc_id, lang_pred and score.

    All windows of a text count, and the language with the highest mean chance wins. Null texts
    and texts without a letter are `und` with score 0, as is everything without a network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start():
        own = shared.value

        def predict(rows: dict[str, list]) -> dict:
            known = [i for i, text in enumerate(rows["text"]) if own and text and any(map(str.isalpha, text))]
            names, scores = [UNKNOWN] * len(rows["text"]), [0.0] * len(rows["text"])
            cut = [windows_of(rows["text"][i]) for i in known]
            if cut:
                windows = np.concatenate(cut)
                chances = np.concatenate([own.chances(windows[i: i + batch]) for i in range(0, len(windows), batch)])
                starts = np.cumsum([0] + [len(c) for c in cut[:-1]])
                means = np.add.reduceat(chances, starts) / np.array([[len(c)] for c in cut])
                for i, mean in zip(known, means):
                    names[i], scores[i] = own.languages[mean.argmax()], float(min(1, mean.max()))
            return {"doc_id": rows["doc_id"], "lang_pred": names, "score": scores}

        return predict

    return map_batches(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", start)
