"""DataFrame-in, DataFrame-out operators; none runs an action unless its
docstring says so."""
