"""lexatlas: Spark jobs over geo-referenced, cross-linguistic wordlists.

The library reads CLDF-style wordlists (languages, parameters, forms), site
tables and fetched CSV files, and answers concept, text and place queries over
every dataset at once, builds presence matrices, clusters languages, cuts
vector-tile pyramids and cleans stored model replies.  Every operator is a
function from DataFrames to a DataFrame; ``lexatlas.plans`` wires them to the
stored tables with the default arguments a user would pass.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value inside Python UDFs.

    Executors then need no copy of the package on their path; the functions a
    UDF uses travel with the task, as with any closure.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # pyspark absent or an older cloudpickle: ship with --py-files
        pass


_ship_by_value()
