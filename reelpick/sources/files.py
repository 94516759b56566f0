"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List a directory's entry names, fetched as one string because a JVM call per entry would slow streams."""
        path = self._path(directory)
        if not self._system.exists(path) or not len(
            paths := self._paths_of(self._system.listStatus(path))
        ):
            return []
        return (
            self._as_text(paths)[1:-1]
            .replace(f"{paths[0].getParent()}/", "")
            .split(",")
        )

    def create_empty(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._path(path), False).close()

    def create_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def rename_own(self, path: str, new_path: str) -> None:
        """Rename a file that the caller has just written to its final path."""
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def remove_own(self, path: str) -> None:
        """Recursively delete a uniquely named file or directory that the caller created earlier in this run."""
        self._system.delete(self._path(path), True)
