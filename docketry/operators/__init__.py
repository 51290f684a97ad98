"""DataFrame-to-DataFrame transformations, independent of sources and sinks."""
