"""The bronze, silver and gold layers and the jobs that rebuild or update them."""
