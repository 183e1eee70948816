"""DataFrame transformations for each layer of the case report pipeline."""
