"""Daily case extracts: five denormalised reports and the job that publishes them."""
