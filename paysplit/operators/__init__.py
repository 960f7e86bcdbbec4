"""DataFrame -> DataFrame building blocks of the commission jobs."""
