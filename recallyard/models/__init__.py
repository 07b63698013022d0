"""DataFrame-to-DataFrame transformations for the warehouse. The jobs handle writes."""
