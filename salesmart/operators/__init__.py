"""DataFrame-in, DataFrame-out transformations, from cleaning to the business marts."""
