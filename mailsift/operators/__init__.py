"""DataFrame -> DataFrame steps of the two classifiers."""
