"""Product and marketing analytics as PySpark jobs.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources`` all file
I/O, ``plans`` the analyses and their batch jobs, and ``streaming`` their streaming counterparts.
"""

__version__ = "0.1.0"
