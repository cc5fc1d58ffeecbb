import tracemalloc

import numpy as np

from tastemap.llm.ngrams import fit_softmax


def test_fitting_copies_the_features_once():
    random = np.random.default_rng(1)
    x = random.random((4000, 1000), np.float32)
    y = (x[:, 0] > 0.5).astype(np.int64)
    tracemalloc.start()
    fit_softmax(x, y, 2, steps=3)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1.5 * x.nbytes
