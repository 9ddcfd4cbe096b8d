"""Business logic of the marketplace and lending analytics, composed from operators."""
