"""Order fulfilment: shipping labels, stock allocation, backlog and shipping times."""
