"""Reading captured responses, the state tables and the review store."""
