"""nbflow: a multinomial naive Bayes text classifier built on Spark DataFrames.

The library reads labelled documents from class-per-directory file trees (or
listings of such trees stored as tables), trains a model that is nothing more
than two count tables, scores and classifies new documents, and reports
per-class, macro- and micro-averaged precision, recall and F1.

Sub-packages:

* ``functions``  column expressions: decoding, tokenising, path parts, metrics
* ``sources``    readers for file trees, listings, saved stage files and streams
* ``operators``  DataFrame -> DataFrame building blocks: model, scoring, evaluation
* ``plans``      named jobs that compose the operators over a folder of tables
* ``streaming``  Structured Streaming jobs over the incoming document feed
"""

__version__ = "0.1.0"
