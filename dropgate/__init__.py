"""Turn daily drops of messy CSV files into clean, typed, traceable tables with Spark.

``feeds`` declares each feed's schema and validation rules. ``functions`` contains column
expressions, and ``operators`` the DataFrame transformations built from them. ``sources`` handles
storage I/O. ``plans`` contains the batch jobs and ``streaming`` the incremental jobs. ``reports``
and ``models`` help the ingestion team analyze the data that senders deliver.
"""

__version__ = "0.1.0"
