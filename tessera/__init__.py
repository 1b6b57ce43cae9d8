"""tessera: table, text, model and stream jobs expressed as Spark plans.

The package is organised by role:

* ``sources``   - readers and writers for delimited text, rating lines, word lists.
* ``functions`` - column expressions (numeric parsing, text cleaning).
* ``operators`` - relational building blocks (numbering, splits, ranking metrics).
* ``models``    - regression, logistic, similarity, clustering and recommendation.
* ``streaming`` - the meter-reading stream and its keyed usage table.
* ``plans``     - named jobs that read a folder of tables and return a DataFrame.
"""

import sys

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's Python functions to executors by value.

    Pandas UDFs and ``mapInPandas`` bodies then run on executors that do not
    have the package installed (no ``--py-files`` needed).
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
