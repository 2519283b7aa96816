"""Spam/ham classification of e-mail subject lines on Apache Spark.

Two naive Bayes classifiers are offered, both as lazy DataFrame plans:

* the *count* classifier: exact word counts of cleaned subject lines, with its
  own smoothing and priors taken from distinct-word counts;
* the *hashed* classifier: multinomial naive Bayes over 100 hashed features.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (end-to-end
jobs and reports over the mail tables) and ``streaming`` (incremental jobs).
"""

__version__ = "0.1.0"
