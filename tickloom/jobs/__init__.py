"""Jobs that read and write stores: polling, reporting, maintenance, and the service that orchestrates them."""
