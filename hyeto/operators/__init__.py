"""DataFrame operators used to build the jobs. All of them tolerate heavily skewed keys."""
