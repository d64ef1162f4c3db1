"""Reports on revenue, products, customers, inventory and web traffic, built on the mart."""
