"""Read-only business reports on orders, sales, customers, reviews, sellers and delivery."""
