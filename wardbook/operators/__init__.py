"""DataFrame-to-DataFrame transformations that neither locate inputs nor publish outputs."""
