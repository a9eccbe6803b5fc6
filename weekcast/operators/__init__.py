"""DataFrame transformations that turn raw order lines into features and reports."""
