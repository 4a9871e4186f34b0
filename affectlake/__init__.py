"""affectlake: emotion recognition from eye-gaze samples and EEG epoch features on Apache Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``), column
functions (``functions``), table readers and writers (``sources``), model
estimators (``models``), Structured Streaming jobs (``streaming``) and the
end-to-end jobs that combine them (``plans``).  Every job takes the folder that
holds the input tables and returns a lazily planned DataFrame.
"""

__version__ = "0.1.0"
