"""Principal-component projection of standardised rows.

The covariance (d x d, bounded by the feature count) is accumulated by
MLlib's distributed Gramian; only the eigenvectors reach the driver.  Each
vector is signed so its largest-magnitude loading is positive, which makes
the projection repeatable across runs and engines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signed_components(pc: np.ndarray) -> np.ndarray:
    out = pc.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def pca_2d(rows: DataFrame, key: str, feature_cols: list[str], extra: list[str] | None = None) -> DataFrame:
    """pc1, pc2 per row: projections on the two leading unit eigenvectors."""
    from pyspark.ml.feature import PCA, VectorAssembler
    extra = extra or []
    n = rows.count()
    if n < 2 or not feature_cols:
        return rows.select(key, *extra, F.lit(0.0).alias("pc1"), F.lit(0.0).alias("pc2"))
    vec = VectorAssembler(inputCols=feature_cols, outputCol="v").transform(rows.select(key, *extra, *feature_cols))
    k = min(2, len(feature_cols))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec)
    pc = signed_components(model.pc.toArray())
    from failcast.operators.neighbours import dot
    x = F.array(*[F.col(f"`{c}`").cast("double") for c in feature_cols])
    cols = [(dot(x, [float(v) for v in pc[:, j]]) if j < pc.shape[1] else F.lit(0.0)).alias(f"pc{j + 1}")
            for j in range(2)]
    return rows.select(key, *extra, *cols)
