"""DataFrame -> DataFrame building blocks of the flow, price and network jobs."""
