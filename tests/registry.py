"""Map query names to the plan functions that compute them."""

from quarry.plans import baskets, custom, io, matrix, recommend, sentiment, text

MODULES = [baskets, recommend, text, sentiment, custom, matrix, io]


def query(name):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
