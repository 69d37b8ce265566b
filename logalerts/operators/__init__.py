"""DataFrame -> DataFrame transformations.  They work on batch and streaming frames alike."""
