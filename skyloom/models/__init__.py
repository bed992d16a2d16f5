"""Training, tuning and persistence of temperature models. Every fit runs as a distributed Spark ML job."""
