"""DataFrame-to-DataFrame operators: generic building blocks and domain transforms."""
