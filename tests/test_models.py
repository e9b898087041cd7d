import numpy as np


def test_colour_summary_of_a_picture_does_not_depend_on_others():
    from postweave.operators.images import colour_features
    grey, mixed = np.full((3, 3), 51.0), np.array([[255.0, 0, 0], [0, 0, 255], [0, 0, 0]])
    together = colour_features([grey, mixed, grey])
    assert np.allclose(together[0], [0.2] * 3 + [0] * 3 + [0.2, 0, 1, 0])
    assert np.allclose(together[1, :7], [*mixed.mean(axis=0) / 255, *mixed.std(axis=0) / 255, 2 / 3])
    assert (together[1] == colour_features([mixed])[0]).all() and (together[0] == together[2]).all()
